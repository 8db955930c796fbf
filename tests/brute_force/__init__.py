"""Brute-force reference implementations of logic that SQL cannot express. They share no code with the library."""
