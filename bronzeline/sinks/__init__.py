"""Writers of bronze and derived tables."""

__all__ = [
]
