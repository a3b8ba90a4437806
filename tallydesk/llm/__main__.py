from tallydesk.cli import main
from tallydesk.llm import jobs

main(offered={name: getattr(jobs, name) for name in jobs.__all__})
