"""DataFrame operators: preparation, profiles, factor joins, normal equations, scoring and catalogue search."""
