"""Market-basket analysis: frequent itemsets, association rules and the offers derived from them."""
