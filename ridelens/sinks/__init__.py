"""Writers: versioned catalog tables, keyed publication, store cells, feed messages."""
