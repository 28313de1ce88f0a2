"""The Mills ratio of the standard normal distribution: its survival function divided by its density."""

import math
from functools import reduce

import numpy as np

SQRT_TWO_PI = math.sqrt(2 * math.pi)

# Polynomial factors, highest power first, of the rational approximation in Dia (2023), "Approximate
# incomplete integrals, application to complementary error function". Its relative error is below 2**-53.
_NUMERATOR_FACTORS = (
    (1, 8.42742300458043240, 18.38871225773938487),
    (1, 7.30756258553673541, 18.25323235347346525),
    (1, 5.66479518878470765, 18.61193318971775795),
    (1, 4.91396098895240075, 24.14804072812762821),
    (1, 3.83362947800146179, 11.61511226260603247),
)
_DENOMINATOR_FACTORS = (
    (1, 2.92678600515804815),
    (1, 5.81582518933527391, 8.97280659046817350),
    (1, 5.70347935898051437, 10.27157061171363079),
    (1, 5.51862483025707963, 12.72323261907760928),
    (1, 5.26184239579604207, 16.88639562007936908),
    (1, 4.92081346632882033, 24.12333774572479110),
)
MILLS_NUMERATOR = reduce(np.polymul, _NUMERATOR_FACTORS).tolist()
MILLS_DENOMINATOR = reduce(np.polymul, _DENOMINATOR_FACTORS).tolist()


def mills_ratio(z: np.ndarray) -> np.ndarray:
    """Return the Mills ratio for ``z >= 0``."""
    return np.polyval(MILLS_NUMERATOR, z) / np.polyval(MILLS_DENOMINATOR, z)
