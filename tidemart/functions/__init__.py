"""Column-level building blocks: every function returns a Spark ``Column``.

They are compositions of Spark's built-in expressions, so they run inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""
