"""Data layers for violation maps. Rendering is left to downstream consumers."""
