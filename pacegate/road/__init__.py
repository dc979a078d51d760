"""Road reference data: cameras and the segments between them."""
