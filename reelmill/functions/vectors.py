"""Per-row vector norms, similarity and scaling. See `operators.vectors` for batch operations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmill.functions.scalars import is_finite


def norm(vector: Column | str, size: int) -> Column:
    """Return the L2 norm as a double, or null unless the vector is `size` finite values."""
    l2_norm = F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x,
        lambda acc: F.when(is_finite(acc), F.sqrt(acc)),
    )
    return F.when(F.array_size(vector) == size, l2_norm)


def is_valid_vector(vector: Column | str, size: int) -> Column:
    """Check that a vector is non-zero and consists of `size` finite values. Never returns null."""
    return F.coalesce(norm(vector, size) > 0, F.lit(False))


def cosine(left: Column | str, right: Column | str, size: int) -> Column:
    """Return the cosine similarity as a double, or null if either vector is invalid."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    dot = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return F.try_divide(dot, norm(left, size) * norm(right, size))


def divide(vector: Column | str, divisor: Column) -> Column:
    """Divide a vector element-wise by `divisor`, returning single-precision floats."""
    return F.transform(vector, lambda x: (x / divisor).cast("float"))
