"""Readers and writers: raw tables, the rating topic, the CSV archive, the
film catalogue and the statistics document store."""
