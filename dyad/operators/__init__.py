"""DataFrame operators: graphs, claims, matching, augmentation, verification."""
