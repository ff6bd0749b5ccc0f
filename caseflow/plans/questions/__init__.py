"""Research questions, each implemented as a function that aggregates the case mart into a small metrics table.

Unless documented otherwise, a *recovery* is a judicial recovery filed under the current law,
a median is the lower middle value, and a metric computed over no values is null.
"""
