"""Data quality audits of the feed, past loads and the effects of the parsing rules."""
