"""Read-only reports on the warehouse and the crawl that feeds it."""
