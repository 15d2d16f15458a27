"""Reading and storing tables: feeds, curated loads, quote lines, table writes."""
