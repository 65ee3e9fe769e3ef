"""Text-to-SQL for business questions: prompting, screening, execution, narration and scoring."""
