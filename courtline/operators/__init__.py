"""DataFrame-to-DataFrame transforms; none of them triggers an action."""
