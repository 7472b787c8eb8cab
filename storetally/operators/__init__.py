"""Pure DataFrame transformations: visits, orders, attribution and the standard reports."""
