"""SQL expressions for the standard normal distribution, since Spark has no built-in error function."""

from strikeline.kernels.normal import MILLS_DENOMINATOR, MILLS_NUMERATOR, SQRT_TWO_PI

# Beyond this many standard deviations, the density underflows to zero in double precision.
_TAIL_CUTOFF = 40


def normal_pdf(z: str) -> str:
    """Return SQL for the standard normal PDF at the expression ``z``."""
    return f"({1 / SQRT_TWO_PI!r}D * exp(-0.5D * ({z}) * ({z})))"


def normal_cdf(z: str) -> str:
    """Return SQL for the standard normal CDF at the expression ``z``, to full relative precision in the lower tail."""
    abs_z = f"least(abs({z}), {_TAIL_CUTOFF})"
    tail_prob = f"{_horner(MILLS_NUMERATOR, abs_z)} / {_horner(MILLS_DENOMINATOR, abs_z)} * {normal_pdf(z)}"
    return f"(IF({z} > 0, 1, 0) + IF({z} > 0, -1, 1) * {tail_prob})"


def _horner(coefficients: list[float], x: str) -> str:
    expr = f"{coefficients[0]!r}D"
    for coefficient in coefficients[1:]:
        expr = f"({expr} * {x} + {coefficient!r}D)"
    return expr
