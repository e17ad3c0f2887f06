"""Reading the feed and master data, and the table store the warehouse writes to."""
