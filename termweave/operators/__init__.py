"""DataFrame operators: cleaning, matching, graph nesting, analytics and sales reports."""
