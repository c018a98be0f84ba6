"""Operations for preparing training text: filtering, de-duplication, search, mixing, sharding.

Nothing else in the library imports this package.
"""

import sys

from ..config import ship_by_value

ship_by_value(sys.modules[__name__])
