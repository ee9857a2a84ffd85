"""End-to-end jobs. Each job reads the tables it needs from a folder of Parquet tables and returns
a DataFrame; jobs whose purpose is to write (messages, tables, quarantines) write into fresh
folders and return what they wrote, read back under the declared schema."""
