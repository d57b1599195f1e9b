"""Column expressions: cleaning, safe arithmetic, calendar and shopping-day flags.

Import them from ``storecast.functions.expressions``.
"""
