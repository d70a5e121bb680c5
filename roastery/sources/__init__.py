"""Raw table schemas and readers, the CSV landing parser and the table store."""
