"""Run one corpus job over a folder of tables."""

from tableferry.jobs.command import JobCommand
from tableferry.llm import jobs

COMMAND = JobCommand(
    "python -m tableferry.llm",
    __doc__,
    {
        "Compare embeddings.": [jobs.nearest_neighbours, jobs.embedding_duplicates],
        "Judge texts.": [jobs.identified_languages, jobs.toxicity_scores],
        "Find what a model must not learn.": [jobs.personal_data, jobs.leaked_secrets],
        "Find what the corpus repeats.": [
            jobs.simhash_duplicates,
            jobs.repeated_passages,
        ],
        "Compose the training data.": [jobs.source_mix, jobs.packed_sequences],
    },
)

if __name__ == "__main__":
    COMMAND.run()
