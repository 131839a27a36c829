"""Fixed-size training sequence packing: tokenization (`pieces`), bin packing (`best_fit`) and assembly (`sequences`)."""
