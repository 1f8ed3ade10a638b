"""Feed schemas, readers and table writers."""
