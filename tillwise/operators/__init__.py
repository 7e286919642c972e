"""Business logic, implemented as parameterised DataFrame transformations."""
