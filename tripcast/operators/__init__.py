"""DataFrame-to-DataFrame operators: aggregates, profiles, vocabularies, features, models."""
