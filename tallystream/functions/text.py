"""Text expressions: byte decoding and the two tokenizers of the word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what the trimming tokenizer strips
# from both ends of a record before splitting.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def utf8_text(value: Column) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD.

    ``make_valid_utf8`` substitutes maximal subparts as the Unicode standard
    recommends; unlike ``decode`` it never throws on bad bytes. Null stays null.
    """
    return F.make_valid_utf8(value.cast("string"))


def space_tokens(line: Column) -> Column:
    """Split a line at every U+0020, dropping trailing empty tokens.

    Leading and inner empty tokens stay; an empty line gives one empty token
    and a non-empty line of only spaces gives none. Joining the tokens with
    single spaces gives the line without its trailing spaces.
    """
    stripped = F.rtrim(line, F.lit(" "))
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def trim_control(text: Column) -> Column:
    """Strip every character up to U+0020 from both ends of the text."""
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))


def trimmed_space_tokens(text: Column) -> Column:
    """Trim control characters and spaces, then split at every U+0020.

    All empty tokens are kept, so a blank record gives one empty token.
    """
    return F.split(trim_control(text), " ", -1)
