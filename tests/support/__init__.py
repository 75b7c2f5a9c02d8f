"""Test data builders and single-machine reference implementations of the library's computations."""
