"""Tables that are updated incrementally instead of rebuilt. Every merge is idempotent."""
