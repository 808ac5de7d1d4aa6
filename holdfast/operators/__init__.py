"""DataFrame transformations.

Operators expect missing numeric values to be null, never NaN. The readers in ``holdfast.sources``
guarantee this; pass any other DataFrame through ``holdfast.schemas.conform_to_schema`` first.
"""
