"""DataFrame operators: range geolocation, rankings, word counts, counters, table operations."""
