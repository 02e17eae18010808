"""Write pages to, and read captures from, web archives in the WARC 1.1 format (ISO 28500)."""
