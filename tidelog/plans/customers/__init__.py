"""Jobs that build and maintain the customer table and its history from the customer log."""
