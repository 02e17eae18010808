"""Template-based detection of licence texts and notices."""
