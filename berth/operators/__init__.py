"""Pure DataFrame operators: cleansing, dimensions, facts, cycles, rating and quality."""
