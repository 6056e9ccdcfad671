"""Player analytics: records, activity over time, ratings, profiles and tournaments."""
