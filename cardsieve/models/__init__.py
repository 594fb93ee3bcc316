"""Hold-out split, boosted-tree fraud classifier, scoring and the hold-out report."""
