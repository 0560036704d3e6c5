"""Identity resolution: link duplicate constituent ids and group people who give jointly."""
