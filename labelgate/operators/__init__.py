"""DataFrame-to-DataFrame steps: corpus, index, requests, retrieval, prompts, generation, evaluation, cells."""
