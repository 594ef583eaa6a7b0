"""DataFrame-to-DataFrame operators: dedup, cleaning, KPIs, reports, layout."""
