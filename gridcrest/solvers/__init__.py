"""Numerical solvers that run inside tasks, on groups that Spark has already reduced to a bounded size."""


class ConvergenceError(ArithmeticError):
    """Raised when a solver reaches its iteration limit without meeting its tolerance."""
