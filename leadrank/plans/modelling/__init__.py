"""Training, applying and inspecting the conversion model."""
