"""DataFrame-to-DataFrame operators: windows, watermarks, late data, ranking, alerts, buckets, ids."""
