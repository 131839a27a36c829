"""Main text extraction from web pages using a graphical model of the DOM. See `extraction` for the entry points."""
