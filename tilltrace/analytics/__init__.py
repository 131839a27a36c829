"""Shop analytics reports, each implemented as a DataFrame transformation."""
