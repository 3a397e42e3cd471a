"""Web archives packaged as ZIP files (the WACZ layout): WARC members with CDXJ indexes."""
