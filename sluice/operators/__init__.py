"""DataFrame operators of the text, graph and traffic job families."""
