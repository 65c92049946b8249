"""Business analytics functions that transform invoice lines or sales into result DataFrames."""
