"""Table loaders, text-line readers and writers."""

from planar.sources import tables

__all__ = ["tables"]
