"""The vehicle registry: current owners, ownership history and violations by owner."""
