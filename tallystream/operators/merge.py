"""Merging updates into the documents of a keyed store."""

from __future__ import annotations

from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from tallystream.sources.store import StoreLayout


def key_doc_id(*parts: Column) -> Column:
    """A 24-hex-digit document id derived from the given columns.

    The parts are length-prefixed before hashing so that different tuples
    never give the same input text.
    """
    pieces = []
    for p in parts:
        text = p.cast("string")
        pieces += [F.coalesce(F.length(text).cast("string"), F.lit("-")), F.lit(":"),
                   F.coalesce(text, F.lit(""))]
    return F.substring(F.sha2(F.concat(*pieces), 256), 1, 24)


def upsert_documents(store: DataFrame, updates: DataFrame, layout: StoreLayout) -> DataFrame:
    """Merge updates into documents by the layout's keys.

    Every document whose keys equal an update's gets the update's fields, in the types of the store;
    all its other fields stay. An update with no document adds one, whose id is derived from the
    keys, so applying the same updates again changes nothing. Documents with a null key never match.
    ``updates`` must hold one row per key.

    Documents meet updates in a left join (updates are the small side, and adaptive execution can
    split a key held by very many documents); keys with no document are found with an anti join
    against the distinct stored keys.
    """
    kinds = {f.name: f.dataType for f in layout.schema.fields}
    u = updates.select(*[F.col(c).cast(kinds[c]).alias(f"_u_{c}") for c in layout.keys + layout.updates])

    def same_keys(documents: DataFrame) -> Column:
        terms = [documents[k] == u[f"_u_{k}"] for k in layout.keys]
        return reduce(lambda a, b: a & b, terms)

    has_update = F.col(f"_u_{layout.keys[0]}").isNotNull()
    documents = store.join(u, same_keys(store), "left").select(*[
        F.when(has_update, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in layout.updates else F.col(c)
        for c in layout.columns])
    stored_keys = store.select(*layout.keys).dropna().distinct()
    unmatched = u.join(stored_keys, same_keys(stored_keys), "left_anti")

    def new_field(name: str) -> Column:
        if name == layout.doc_id:
            return key_doc_id(*[F.col(f"_u_{k}") for k in layout.keys])
        return F.col(f"_u_{name}") if name in layout.keys + layout.updates else F.lit(None).cast(kinds[name])

    return documents.unionByName(unmatched.select(*[new_field(c).alias(c) for c in layout.columns]))
