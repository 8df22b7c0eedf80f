"""Diagnostic jobs that trace individual refresh steps.

When a published figure looks wrong, these jobs show how each rule transformed the stored data:
its input values, output values and row counts.
"""
