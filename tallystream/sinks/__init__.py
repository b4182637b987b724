"""Writers: the keyed store, appended documents and published topics."""
