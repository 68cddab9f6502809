"""DataFrame transformations: weekly pipeline steps and general-purpose operators."""
