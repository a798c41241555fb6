"""Column expressions: decoding, XML schemas, keys, dates and GUIDs."""
