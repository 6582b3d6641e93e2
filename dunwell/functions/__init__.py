"""Column -> Column building blocks: text folding, local time, business rules."""
