"""Web archives: WARC records inside ZIP packages that follow the WACZ layout."""
