"""Read inputs against declared schemas and publish outputs atomically."""
