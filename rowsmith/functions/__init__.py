"""Column expressions used by the operators and jobs; all are Spark built-ins."""

from rowsmith.functions import logs, numeric

__all__ = ["logs", "numeric"]
