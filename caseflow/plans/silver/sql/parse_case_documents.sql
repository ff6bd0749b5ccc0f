SELECT * EXCLUDE (doc) FROM typed_captures
