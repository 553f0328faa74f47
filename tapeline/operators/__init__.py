"""Reusable, skew-resistant DataFrame transformations. No hot symbol, bucket or duplicate group ends up in a single task."""
