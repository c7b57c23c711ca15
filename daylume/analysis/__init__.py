"""Archive analyses implemented as DataFrame transformations. Callers are responsible for data location."""
