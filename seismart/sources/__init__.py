"""Reading the feed's fetch log and lines, and writing the landing zone."""
