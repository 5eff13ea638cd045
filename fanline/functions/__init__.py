"""Column expressions: route keys, message body decoding, attribute lookup."""
