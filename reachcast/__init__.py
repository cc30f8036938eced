"""reachcast: estimate how many different people a portfolio of projects reached.

The inputs are overlapping aggregate counts reported per indicator, with no person
identifiers. Each reported value is spread over age brackets and sexes, then combined
from project to programme, overlap zone, country and global level, taking the maximum
where populations are assumed to be the same people and the sum where they are assumed
to differ. Everything is expressed as lazy Spark DataFrame plans.
"""

__all__ = ["session", "jobs"]
